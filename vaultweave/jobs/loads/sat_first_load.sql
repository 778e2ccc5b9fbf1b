with staged as (
    select coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        extract_date::timestamp as last_updated, 'catalog' as dv_source, p_name, p_price
    from product_extract
    union
    select repeat('0', 32), timestamp '1900-01-01', 'System', null, null
)
select hk_product,
    md5(concat_ws('||',
        coalesce(nullif(upper(replace(trim(p_name), 'ß', 'SS')), ''), '^^'),
        coalesce(p_price::text, '^^')
    )) as hd_product_s,
    last_updated, dv_source, p_name, p_price
from staged
