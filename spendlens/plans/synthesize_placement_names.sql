WITH rows AS (SELECT *, trim(coalesce(placement, '')) = '' AS blank, string_split(placement, '_') AS parts FROM reach_rows),
sites AS (SELECT site, arg_min(parts[2], row_id) AS part FROM rows WHERE NOT blank AND trim(coalesce(parts[2], '')) <> '' GROUP BY site),
labels AS (SELECT campaign_label, arg_min(parts[16], row_id) AS part FROM rows
           WHERE NOT blank AND trim(coalesce(parts[16], '')) <> '' GROUP BY campaign_label)
SELECT row_id, day, CASE WHEN blank THEN '_' || coalesce(s.part, '') || repeat('_', 14) || coalesce(l.part, '') ELSE placement END AS placement,
       blank AS synthesized, impressions, reach
FROM rows LEFT JOIN sites s USING (site) LEFT JOIN labels l USING (campaign_label)
