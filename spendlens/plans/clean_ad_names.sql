SELECT ad_name, regexp_replace(ad_name, '^(?is).*\.(mp4|mov|avi)_', '') AS clean FROM (SELECT DISTINCT ad_name FROM ad_delivery)
