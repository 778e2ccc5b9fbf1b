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
),
stored as (
    select 'customer_h' as target, lower(hex(hk_customer)) as hash_key from customer_h
    union select 'customer_s', lower(hex(hk_customer)) from customer_s
    union select 'customer_es', lower(hex(hk_customer)) from customer_es
    union select 'contact_ms', lower(hex(hk_customer)) from contact_ms
    union select 'subscription_l', lower(hex(hk_subscription)) from subscription_l
    union select 'subscription_es', lower(hex(hk_subscription)) from subscription_es
)
select target, hash_key, extract_date, last_updated, dv_source
from staged anti join stored using (target, hash_key)
qualify row_number() over (partition by target, hash_key order by extract_date, last_updated) = 1
