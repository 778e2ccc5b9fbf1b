-- Step n of each recursion holds every key's newest row after the n-th load.
with recursive staged as (
    select distinct unhex(md5(c_custkey::text)) as hk_customer, c_custkey,
        unhex(md5(concat_ws('||',
            coalesce(c_acctbal::text, '^^'),
            coalesce(nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
        ))) as hd_customer_s,
        extract_date + time '06:00' as last_updated, 'crm' as dv_source, c_name, c_segment, c_acctbal,
        dense_rank() over (order by extract_date) as step
    from customer_extract
),
run as (select distinct step, last_updated as run_time from staged),
satellite as (
    select *, 0::bigint as step from customer_s
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
    union all
    select * from (
        select * replace (step + 1 as step) from satellite where step < (select max(step) from run)
        union all
        select * exclude (c_custkey) from staged anti join satellite using (hk_customer, hd_customer_s)
        where step = (select max(step) + 1 from satellite) and last_updated > (select max(last_updated) from satellite)
    )
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
effectivity as (
    select hk_customer, last_updated, is_deleted, 0::bigint as step from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
    union all
    select hk_customer, if(flips, run_time, last_updated), if(flips, is_absent, is_deleted), step
    from (
        select hk_customer, last_updated, is_deleted, run.*, c_custkey is null as is_absent,
            is_deleted is null or (is_deleted <> is_absent and run_time >= last_updated) as flips
        from effectivity
        full join (select hk_customer, c_custkey from staged where step = (select max(step) + 1 from effectivity))
            using (hk_customer)
        join run on run.step = (select max(step) + 1 from effectivity)
    )
),
hub as (
    select hk_customer, c_custkey from customer_h
    union
    select hk_customer, c_custkey from staged anti join customer_h using (hk_customer)
)
select lower(hex(hk_customer)) as hk_customer, c_custkey, c_name, c_segment, c_acctbal,
    satellite.last_updated, dv_source
from hub join satellite using (hk_customer) join effectivity using (hk_customer, step)
where step = (select max(step) from run) and not is_deleted and hub.hk_customer <> unhex(repeat('0', 32))
