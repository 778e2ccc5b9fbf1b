select 'orders' as dv_source, changed_at as last_updated,
    md5(o_orderkey::text) as hk_order,
    coalesce(md5(c_custkey::text), repeat('0', 32)) as hk_customer,
    coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
    md5(concat(o_orderkey, '-', c_custkey, '-', company_code, '-', article_no)) as hk_order_link
from order_feed
union all
select 'System', timestamp '1900-01-01', repeat('0', 32), repeat('0', 32), repeat('0', 32), repeat('0', 32)
