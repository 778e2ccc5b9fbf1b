with staged as (
    select md5(concat(o_orderkey, '-', c_custkey, '-', company_code, '-', article_no)) as hk_order_link,
        md5(o_orderkey::text) as hk_order, changed_at, received_at::date as load_date
    from order_feed
    qualify row_number() over (partition by o_orderkey, changed_at, received_at::date order by change_id desc) = 1
),
timely as (
    select * from staged
    where not exists (
        select 1 from staged as earlier
        where earlier.hk_order = staged.hk_order
            and earlier.load_date < staged.load_date and earlier.changed_at >= staged.changed_at
    )
),
moves as (
    select * from timely
    qualify hk_order_link is distinct from lag(hk_order_link) over (partition by hk_order order by changed_at)
),
endings as (
    select *, lag(hk_order_link) over line as ended, lag(changed_at) over line as ended_since
    from moves
    window line as (partition by hk_order order by changed_at)
)
select hk_order_link, hk_order, changed_at as last_updated, 'orders' as dv_source, changed_at as start_date,
    timestamp '9999-12-31' as end_date, false as is_deleted, load_date
from moves
union all
select ended, hk_order, changed_at, 'orders', ended_since, changed_at, true, load_date
from endings
where ended is not null
