-- Step n of the recursion holds the whole satellite after the n-th load.
with recursive staged as (
    select distinct md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no)) as hk_subscription,
        md5(concat_ws('||',
            coalesce(monthly_fee::text, '^^'),
            coalesce(seats::text, '^^')
        )) as hd_subscription_s,
        modified_at as last_updated, 'billing' as dv_source, seats, monthly_fee,
        extract_date, dense_rank() over (order by extract_date) as step
    from subscription_extract
),
satellite as (
    select * from staged where step = 1
    union all (
        with newest as (
            select * from satellite
            qualify row_number() over (partition by hk_subscription order by last_updated desc) = 1
        )
        select * replace (step + 1 as step) from satellite where step < (select max(step) from staged)
        union all
        select staged.*
        from staged left join newest using (hk_subscription)
        where staged.step = (select max(step) + 1 from satellite)
            and staged.last_updated > (select max(last_updated) from satellite)
            and staged.hd_subscription_s is distinct from newest.hd_subscription_s
    )
)
select * exclude (step, extract_date) from satellite where step = (select max(step) from staged)
