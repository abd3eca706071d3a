SELECT dictionary, placement_name, vendor,
       CASE WHEN coalesce(string_split(placement_name, '_')[2] = vendor, false) THEN 'vendor-coded'
            ELSE placement_name END AS named
FROM placement_dictionary
