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
),
newest as (
    select * replace (lower(hex(hk_customer)) as hk_customer), timestamp '2025-03-05 06:00' as run_time
    from customer_es
    qualify row_number() over (partition by customer_es.hk_customer order by last_updated desc) = 1
),
appended as (
    select hk_customer, modified_at as last_updated, dv_source,
        modified_at as start_date, timestamp '9999-12-31' as end_date, false as is_deleted
    from staged anti join newest using (hk_customer)
    union all
    select hk_customer, if(modified_at > last_updated, modified_at, run_time), staged.dv_source,
        modified_at, timestamp '9999-12-31', false
    from staged join newest using (hk_customer)
    where is_deleted
    union all
    select hk_customer, run_time, dv_source, last_updated, run_time, true
    from newest anti join staged using (hk_customer)
    where not is_deleted
)
select * from appended where hk_customer <> repeat('0', 32)
