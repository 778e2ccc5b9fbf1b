select company_code, article_no, extract_date,
    md5(concat_ws('||',
        coalesce(nullif(upper(replace(trim(p_name), 'ß', 'SS')), ''), '^^'),
        coalesce(p_price::text, '^^'),
        coalesce(nullif(upper(replace(trim(plant_no), 'ß', 'SS')), ''), '^^')
    )) as hd_default,
    md5(concat_ws(';',
        coalesce(nullif(upper(replace(trim(p_name), 'ß', 'SS')), ''), '<null>'),
        coalesce(p_price::text, '<null>'),
        coalesce(nullif(upper(replace(trim(plant_no), 'ß', 'SS')), ''), '<null>')
    )) as hd_custom
from product_extract
