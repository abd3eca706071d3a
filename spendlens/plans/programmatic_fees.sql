SELECT source_key, pull_id, day, placement, programmatic_fee FROM costed
