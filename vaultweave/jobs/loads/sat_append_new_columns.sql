-- Step n of the recursion holds the whole satellite after the n-th load.
with recursive staged as (
    select distinct md5(c_custkey::text) as hk_customer,
        md5(concat_ws('||',
            coalesce(c_acctbal::text, '^^'),
            coalesce(nullif(upper(replace(trim(c_country), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
        )) as hd_customer_s,
        extract_date + time '06:00' as last_updated, 'crm' as dv_source, c_name, c_segment, c_acctbal, c_country,
        extract_date, dense_rank() over (order by extract_date) as step
    from customer_extract
),
satellite as (
    select lower(hex(hk_customer)) as hk_customer, lower(hex(hd_customer_s)) as hd_customer_s,
        last_updated, dv_source, c_name, c_segment, c_acctbal, null::text as c_country,
            null::date as extract_date, 0::bigint as step
    from customer_s
    union all (
        with newest as (
            select * from satellite
            qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
        )
        select * replace (step + 1 as step) from satellite where step < (select max(step) from staged)
        union all
        select staged.*
        from staged left join newest using (hk_customer)
        where staged.step = (select max(step) + 1 from satellite)
            and staged.last_updated > (select max(last_updated) from satellite)
            and staged.hd_customer_s is distinct from newest.hd_customer_s
    )
)
select * exclude (step, extract_date) from satellite where step = (select max(step) from staged)
