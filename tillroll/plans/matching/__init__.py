"""Entity resolution for accounts, purchases, brands, products and stores."""
