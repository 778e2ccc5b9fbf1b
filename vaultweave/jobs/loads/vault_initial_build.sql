with staged as (
    select unnest(['customer_h', 'customer_s', 'customer_es']) as target, md5(c_custkey::text) as hash_key,
        null::bigint as contact_no, modified_at as last_updated, 'crm' as dv_source, extract_date
    from customer_extract
    union
    select 'contact_ms', md5(c_custkey::text), contact_no, modified_at, 'contacts', extract_date
    from contact_extract
    union
    select unnest(['subscription_l', 'subscription_es']),
        md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no)),
        null, modified_at, 'billing', extract_date
    from subscription_extract
)
select * exclude (extract_date) from staged
qualify extract_date = max(extract_date) over (partition by target)
union all
select unnest(['customer_h', 'customer_s', 'customer_es', 'subscription_l', 'subscription_es']),
    repeat('0', 32), null, timestamp '1900-01-01', 'System'
