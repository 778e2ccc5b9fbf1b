select 'product_extract' as source_table, extract_date as batch_date,
    coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hash_key,
    count(distinct row(p_name, p_price)) as version_count, count(*) as row_count
from product_extract
group by all having version_count > 1
union all
select 'order_feed', received_at::date, md5(o_orderkey::text),
    count(distinct row(changed_at, o_status, o_quantity, o_total)) as version_count, count(*)
from order_feed
group by all having version_count > 1
