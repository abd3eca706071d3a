SELECT dictionary, placement_name, edited_at, campaign, vendor, buy_model, buy_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY dictionary, placement_name
                               ORDER BY edited_at ASC NULLS LAST, campaign ASC NULLS LAST, vendor ASC NULLS LAST,
                                        buy_model ASC NULLS LAST, buy_rate ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT dictionary, placement_name, edited_at, campaign, vendor, buy_model, buy_rate
        FROM placement_dictionary))
WHERE rn = 1
