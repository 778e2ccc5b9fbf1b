with staged as (
    select md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no)) as hk_subscription,
        coalesce(md5(c_custkey::text), repeat('0', 32)) as hk_customer,
        coalesce(md5(nullif(concat(company_code, '-', article_no), '-')), repeat('0', 32)) as hk_product,
        modified_at as last_updated, 'billing' as dv_source, extract_date
    from subscription_extract
)
select * from staged
where unhex(hk_subscription) not in (select hk_subscription from subscription_l)
qualify row_number() over (partition by hk_subscription order by extract_date) = 1
