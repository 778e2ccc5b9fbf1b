with natural_keys as (
    select distinct change_id, o_orderkey::text as nk_order,
        coalesce(c_custkey::text, repeat('0', 32)) as nk_customer,
        coalesce(nullif(concat(company_code, '-', article_no), '-'), repeat('0', 32)) as nk_product
    from order_feed
)
select change_id,
    ('0x' || right(md5(nk_order), 16))::ubigint::decimal(20, 0) as sk_order,
    ('0x' || right(md5(nk_customer), 16))::ubigint::decimal(20, 0) as sk_customer,
    ('0x' || right(md5(nk_product), 16))::ubigint::decimal(20, 0) as sk_product
from natural_keys
