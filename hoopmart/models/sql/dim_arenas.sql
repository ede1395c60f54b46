SELECT md5(arena_name || '-' || city) AS arena_key,
    * RENAME (city AS arena_city, state_or_country AS arena_state_or_country)
FROM arena_mappings
