with staged as (
    select distinct md5(c_custkey::text) as hk_customer, contact_no, extract_date + time '06:00' as last_updated,
        true as is_present
    from contact_extract
),
flip as (
    select hk_customer, contact_no, last_updated, is_present is null as is_deleted
    from (select distinct hk_customer, contact_no from staged) cross join (select distinct last_updated from staged)
    left join staged using (hk_customer, contact_no, last_updated)
    qualify is_deleted <> lag(is_deleted, 1, true) over (partition by hk_customer, contact_no order by last_updated)
)
select hk_customer, contact_no, last_updated, 'contacts' as dv_source,
    if(is_deleted, lag(last_updated) over history, last_updated) as start_date,
    if(is_deleted, last_updated, timestamp '9999-12-31') as end_date, is_deleted
from flip
window history as (partition by hk_customer, contact_no order by last_updated)
