with newest_change as (
    select * from order_feed
    qualify row_number() over (partition by o_orderkey order by changed_at desc, change_id desc) = 1
),
fact as (
    select *, coalesce(c_custkey::text, repeat('0', 32)) as nk_customer,
        coalesce(nullif(concat(company_code, '-', article_no), '-'), repeat('0', 32)) as nk_product
    from newest_change
)
select o_orderkey,
    ('0x' || right(md5(nk_customer), 16))::ubigint::decimal(20, 0) as sk_customer,
    ('0x' || right(md5(nk_product), 16))::ubigint::decimal(20, 0) as sk_product,
    ordered_at, o_status, o_total, last_updated as customer_version, c_segment
from fact asof left join customer_s on hk_customer = unhex(md5(c_custkey::text)) and ordered_at >= last_updated
