with mention as (
    select c_custkey, modified_at, 'crm' as dv_source
    from customer_extract where extract_date = (select max(extract_date) from customer_extract)
    union all
    select c_custkey, modified_at, 'contacts'
    from contact_extract where extract_date = (select max(extract_date) from contact_extract)
    union all
    select c_custkey, modified_at, 'billing'
    from subscription_extract where extract_date = (select max(extract_date) from subscription_extract)
    union all
    select null, timestamp '1900-01-01', 'System'
),
staged as (
    select coalesce(md5(c_custkey::text), repeat('0', 32)) as hk_customer, modified_at, dv_source
    from mention
    qualify row_number() over (partition by c_custkey order by modified_at, dv_source) = 1
)
select hk_customer, modified_at as last_updated, dv_source,
    modified_at as start_date, timestamp '9999-12-31' as end_date, false as is_deleted
from staged
