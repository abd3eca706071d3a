SELECT dictionary, placement_name, edited_at,
       CASE WHEN dictionary = 'AdServer_Main' THEN 'Ad Server' ELSE 'Media' END AS vendor_type,
       CASE WHEN dictionary = 'AdServer_Main' THEN 'Standard' ELSE serving END AS serving
FROM placement_dictionary
