with customer_state as (
    select * from customer_es
    where last_updated <= timestamp '2024-10-01'
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
subscription_state as (
    select * from subscription_es
    where last_updated <= timestamp '2024-10-01'
    qualify row_number() over (partition by hk_subscription order by last_updated desc) = 1
)
select lower(hex(hk_subscription)) as hk_subscription, lower(hex(hk_customer)) as hk_customer, c_custkey,
    link.last_updated, link.dv_source
from subscription_l as link
join subscription_state using (hk_subscription)
join customer_h as hub using (hk_customer)
join customer_state using (hk_customer)
where link.last_updated <= timestamp '2024-10-01' and hub.last_updated <= timestamp '2024-10-01'
    and not subscription_state.is_deleted and not customer_state.is_deleted
    and link.hk_subscription <> unhex(repeat('0', 32))
