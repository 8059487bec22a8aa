-- The deferral rate for the columns `product` and `cant_postergar`.
CASE WHEN product ILIKE '%hipotec%' THEN CASE WHEN cant_postergar = 1 THEN 0 ELSE 0.005 END
     WHEN product ILIKE '%consumo%' THEN 0.01
     WHEN product ILIKE '%automo%' THEN 0.02
     ELSE 0 END::DECIMAL(9, 6)
