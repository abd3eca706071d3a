SELECT source_key, pull_id, day, placement, click_share, imp_share FROM shared
