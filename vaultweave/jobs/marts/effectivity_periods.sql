with event as (
    select distinct hk_subscription, last_updated, is_deleted
    from subscription_es
    where hk_subscription <> unhex(repeat('0', 32))
),
period as (
    select hk_subscription, last_updated as valid_from,
        min(last_updated) filter (is_deleted) over (history rows between 1 following and unbounded following) as closed
    from event
    window history as (partition by hk_subscription order by last_updated)
    qualify not is_deleted and lag(is_deleted, 1, true) over history
)
select lower(hex(hk_subscription)) as hk_subscription,
    row_number() over (partition by period.hk_subscription order by valid_from) as period_no,
    valid_from, coalesce(closed, timestamp '9999-12-31') as valid_to, closed is null as is_open
from period
