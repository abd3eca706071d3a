SELECT source_key, day, placement, impressions, clicks, net_cost, ad_name FROM ad_delivery
