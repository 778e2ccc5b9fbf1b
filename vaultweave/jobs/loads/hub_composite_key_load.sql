select coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
    company_code, article_no, extract_date::timestamp as last_updated, 'catalog' as dv_source
from product_extract
where hk_product <> repeat('0', 32)
qualify row_number() over (
    partition by hk_product order by extract_date, company_code nulls first, article_no nulls first
) = 1
union all
select repeat('0', 32), null, null, timestamp '1900-01-01', 'System'
