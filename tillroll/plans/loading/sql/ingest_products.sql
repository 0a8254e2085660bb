SELECT unnest(CASE
           WHEN greatest(count(DISTINCT category_1), count(DISTINCT category_2), count(DISTINCT category_3),
                         count(DISTINCT category_4), count(DISTINCT manufacturer), count(DISTINCT brand)) > 1
           THEN arg_max(struct_pack(category_1, category_2, category_3, category_4, manufacturer, brand), line_no)
           ELSE {'category_1': max(category_1), 'category_2': max(category_2), 'category_3': max(category_3),
                 'category_4': max(category_4), 'manufacturer': max(manufacturer), 'brand': max(brand)} END),
       barcode
FROM $clean_products
GROUP BY barcode, CASE WHEN barcode IS NULL THEN line_no END
