-- Each step of the recursion holds one verdict and the keys that are live after it.
with recursive snapshot as (
    select extract_date, row_number() over (order by extract_date) as step,
        list(distinct md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no))) as staged
    from subscription_extract
    group by extract_date
),
subscription_state as (
    select * from subscription_es
    qualify row_number() over (partition by hk_subscription order by last_updated desc) = 1
),
verdict (step, extract_date, live_count, staged_count, missing_count, arriving_count, is_accepted, live) as (
    select 0::bigint, null::date, 0::bigint, 0::bigint, 0::bigint, 0::bigint, true,
        coalesce(list(lower(hex(hk_subscription))), [])
    from subscription_state
    where not is_deleted and hk_subscription <> unhex(repeat('0', 32))
    union all
    select snapshot.step, snapshot.extract_date, len(live), len(staged),
        len(live) - len(list_intersect(live, staged)) as missing,
        len(staged) - len(list_intersect(live, staged)),
        4 * missing <= len(live) as accepted,
        if(accepted, staged, live)
    from verdict join snapshot on snapshot.step = verdict.step + 1
)
select * exclude (step, live) from verdict where step > 0
