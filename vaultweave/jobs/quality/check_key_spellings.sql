with product_key as (
    select company_code, article_no from product_extract
    union all select company_code, article_no from subscription_extract
    union all select company_code, article_no from order_feed
),
spelling as (
    select coalesce(company_code, '') as company_code, coalesce(article_no, '') as article_no,
        md5(concat(company_code, '-', article_no)) as hk_product, count(*) as row_count
    from product_key
    group by all
)
select company_code, article_no, hk_product,
    first_value(hk_product) over (same_key order by row_count desc, company_code, article_no) as master_hk_product,
    row_count
from spelling
where trim(company_code) <> '' or trim(article_no) <> ''
window same_key as (
    partition by upper(replace(trim(company_code), 'ß', 'SS')), upper(replace(trim(article_no), 'ß', 'SS'))
)
qualify count(*) over same_key > 1
