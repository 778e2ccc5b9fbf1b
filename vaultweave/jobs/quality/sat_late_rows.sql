with staged as (
    select distinct md5(c_custkey::text) as hk_customer, c_custkey, extract_date, modified_at, [
        c_acctbal::text,
        nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''),
        nullif(upper(replace(trim(c_segment), 'ß', 'SS')), '')
    ] as state
    from customer_extract
    where modified_at <= (select max(last_updated) from customer_s)
),
stored as (
    select lower(hex(hk_customer)) as hk_customer, last_updated as stored_at, [
        c_acctbal::text,
        nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''),
        nullif(upper(replace(trim(c_segment), 'ß', 'SS')), '')
    ] as state
    from customer_s
    qualify row_number() over (partition by customer_s.hk_customer order by last_updated desc) = 1
)
select hk_customer, c_custkey, extract_date, modified_at, stored_at,
    case when stored_at is null then 'late_new_key' when modified_at > stored_at then 'late_change' else 'stale_stamp'
    end as reason
from staged left join stored using (hk_customer)
where staged.state is distinct from stored.state
