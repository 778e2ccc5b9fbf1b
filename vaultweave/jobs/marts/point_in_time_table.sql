with month_start as (
    select unnest(generate_series(timestamp '2024-01-01', timestamp '2025-03-01', interval 1 month)) as as_of
),
stamps as (
    select lower(hex(hk_customer)) as hk_customer, as_of,
        (select max(last_updated) from customer_s as s where s.hk_customer = h.hk_customer and s.last_updated <= as_of)
            as sat_at,
        (select max(last_updated) from customer_es as s where s.hk_customer = h.hk_customer and s.last_updated <= as_of)
            as esat_at
    from customer_h as h join month_start on h.last_updated <= as_of
    where h.hk_customer <> unhex(repeat('0', 32))
)
select hk_customer, as_of,
    if(sat_at is null, repeat('0', 32), hk_customer) as sat_hk,
    coalesce(sat_at, timestamp '1900-01-01') as sat_last_updated,
    if(esat_at is null, repeat('0', 32), hk_customer) as esat_hk,
    coalesce(esat_at, timestamp '1900-01-01') as esat_last_updated
from stamps
