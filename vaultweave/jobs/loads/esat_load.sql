-- Step n of the recursion holds the whole satellite after the n-th load.
with recursive staged as (
    select distinct md5(c_custkey::text) as hk_customer,
        modified_at, extract_date, extract_date + time '06:00' as run_time,
        dense_rank() over (order by extract_date) as step
    from customer_extract
),
satellite as (
    select * replace (lower(hex(hk_customer)) as hk_customer), null::date as extract_date, 0::bigint as step
    from customer_es
    union all (
        with newest as (
            select * exclude (extract_date, step) from satellite
            qualify row_number() over (
                partition by hk_customer order by last_updated desc, extract_date desc nulls last
            ) = 1
        ),
        batch as (select * from staged where step = (select max(step) + 1 from satellite)),
        run as (select distinct extract_date, run_time, step from batch)
        select satellite.* replace (run.step as step) from satellite, run
        union all
        select hk_customer, modified_at, 'crm', modified_at, timestamp '9999-12-31', false, extract_date, step
        from batch anti join newest using (hk_customer)
        union all
        select hk_customer, if(modified_at > last_updated, modified_at, run_time), 'crm',
            modified_at, timestamp '9999-12-31', false, extract_date, step
        from batch join newest using (hk_customer)
        where is_deleted
        union all
        select hk_customer, run_time, dv_source, last_updated, run_time, true, extract_date, step
        from newest anti join batch using (hk_customer), run
        where not is_deleted and hk_customer <> repeat('0', 32)
    )
)
select * exclude (step) from satellite where step = (select max(step) from staged) and extract_date is not null
