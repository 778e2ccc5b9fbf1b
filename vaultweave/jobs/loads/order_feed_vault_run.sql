-- Step n of the recursion holds the whole satellite after the n-th load.
with recursive staged as (
    select distinct md5(o_orderkey::text) as hk_order,
        md5(concat_ws('||',
            coalesce(o_quantity::text, '^^'),
            coalesce(nullif(upper(replace(trim(o_status), 'ß', 'SS')), ''), '^^'),
            coalesce(o_total::text, '^^')
        )) as hd_order_s,
        changed_at as last_updated, 'orders' as dv_source, o_status, o_quantity, o_total,
        extract_date, dense_rank() over (order by extract_date) as step
    from (
        select *, received_at::date as extract_date from order_feed
        qualify row_number() over (partition by o_orderkey, extract_date order by changed_at desc, change_id desc) = 1
    )
),
satellite as (
    select * from staged where step = 1
    union all (
        with newest as (
            select * from satellite
            qualify row_number() over (partition by hk_order order by last_updated desc) = 1
        )
        select * replace (step + 1 as step) from satellite where step < (select max(step) from staged)
        union all
        select staged.*
        from staged left join newest using (hk_order)
        where staged.step = (select max(step) + 1 from satellite)
            and staged.last_updated > (select max(last_updated) from satellite)
            and staged.hd_order_s is distinct from newest.hd_order_s
    )
)
select * exclude (step, extract_date) from satellite where step = (select max(step) from staged)
