SELECT english,
       CASE WHEN english IS NULL OR english = '' THEN 'N/A'
            ELSE array_to_string(list_transform(
                   regexp_extract_all(replace(english, '_', ' '), '(\p{L}+|\P{L}+)'),
                   lambda w: upper(w[1:1]) || lower(w[2:])), '') END AS label
FROM (SELECT DISTINCT product_category_name_english AS english FROM category_names)
