-- Prices are whole numbers of ten-thousandths, so that rounding and comparing are exact.
WITH priced AS (
    SELECT *, (final_quantity::DECIMAL(38, 4) * 10000)::HUGEINT AS units,
           ((final_sale::DECIMAL(38, 4) * 200000000)::HUGEINT + units) // (2 * units) AS price
    FROM stored_transactions
    WHERE barcode IS NOT NULL AND final_quantity > 0 AND final_sale > 0
), medians AS (
    SELECT barcode, list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
    FROM priced
    GROUP BY barcode
    HAVING count(*) >= 10
)
SELECT receipt_id, store_name, barcode, final_quantity, final_sale,
       price / 1e4 AS unit_price, middle / 1e4 AS median_price
FROM priced JOIN medians USING (barcode)
WHERE price > 5 * middle OR 5 * price < middle
