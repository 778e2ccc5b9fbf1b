with newest_change as (
    select * from order_feed
    qualify row_number() over (partition by o_orderkey order by changed_at desc, change_id desc) = 1
)
select md5(o_orderkey::text) as hk_order, o_orderkey, change_id, o_status, o_quantity, o_total, o_note, changed_at,
    received_at as last_updated, 'orders' as dv_source
from newest_change
