SELECT language,
       if(language = 'en', 'EN', 'None') AS recoded,
       regexp_extract(lower(trim(language, ' ')), '^[^-_]*') AS base_language,
       coalesce(base_language = 'en' AND recoded = 'None', false) AS lost_english,
       row_count,
       row_count / sum(row_count) OVER () AS row_share
FROM (SELECT language, count(*) AS row_count FROM staged_videos GROUP BY language)
