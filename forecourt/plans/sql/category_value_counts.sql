SELECT column_name, category_value,
       count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM (SELECT split, column_name, category_value
      FROM adverts UNPIVOT (category_value FOR column_name IN (
          make, model, type_of_vehicle, transmission, fuel_type, opc_scheme, eco_category))
      UNION ALL
      SELECT split, 'category', unnest(tags) FROM tagged)
GROUP BY ALL
