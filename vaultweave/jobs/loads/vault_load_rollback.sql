-- The loads are done in two worlds, with and without the withdrawn extract. Step n holds both after n loads.
with recursive staged as (
    select distinct world, md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no)) as hk,
        extract_date + time '06:00' as last_updated,
        dense_rank() over (partition by world order by extract_date) as step
    from subscription_extract, (values ('before'), ('after')) as worlds (world)
    where world = 'before' or extract_date <> date '2025-03-03'
),
effectivity as (
    select world, lower(hex(hk_subscription)) as hk, last_updated, is_deleted, 0::bigint as load, 0::bigint as step
    from subscription_es, (values ('before'), ('after')) as worlds (world)
    union all (
        with live as (
            select * from effectivity
            qualify row_number() over (partition by world, hk order by last_updated desc, load desc) = 1
                and not is_deleted
        ),
        batch as (select * from staged where step = (select max(step) + 1 from effectivity)),
        run as (select distinct world, last_updated, step from batch)
        select effectivity.* replace (run.step as step) from effectivity join run using (world)
        union all
        select world, hk, last_updated, false, step, step from batch anti join live using (world, hk)
        union all
        select world, hk, run.last_updated, true, run.step, run.step
        from live anti join batch using (world, hk) join run using (world)
        where hk <> repeat('0', 32)
    )
),
appended as (
    select 'subscription_es' as target, world, hk, last_updated, is_deleted from effectivity where load > 0
    union
    select 'subscription_l', world, hk, min(last_updated), null
    from staged
    where hk not in (select lower(hex(hk_subscription)) from subscription_l)
    group by world, hk
)
select target, hk as hk_subscription, last_updated, first(is_deleted order by world) as is_deleted,
    case when min(world) = 'before' then 'removed' when max(world) = 'after' then 'added' else 'kept' end as action
from appended
group by target, hk, last_updated
