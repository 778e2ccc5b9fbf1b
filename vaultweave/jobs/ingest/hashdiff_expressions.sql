with hashed as (
    select distinct change_id, o_orderkey, changed_at,
        md5(concat_ws('||',
            'ORDERS V2',
            coalesce(upper((o_quantity >= 10)::text), '^^'),
            coalesce(upper((o_total < 0)::text), '^^'),
            coalesce(nullif(upper(replace(trim(o_status), 'ß', 'SS')), ''), '^^')
        )) as hd_order
    from order_feed
)
select change_id, o_orderkey, hd_order,
    hd_order is distinct from lag(hd_order) over (partition by o_orderkey order by changed_at, change_id) as is_changed
from hashed
