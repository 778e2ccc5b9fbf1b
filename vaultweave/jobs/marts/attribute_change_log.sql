with value as (
    select distinct hk_customer, last_updated, unnest(['c_name', 'c_segment', 'c_acctbal']) as attribute,
        unnest([c_name, c_segment, c_acctbal::text]) as new_value
    from customer_s
    where hk_customer <> unhex(repeat('0', 32))
),
change as (
    select *, lag(new_value) over history as old_value
    from value
    window history as (partition by hk_customer, attribute order by last_updated)
    qualify row_number() over history > 1 and old_value is distinct from new_value
)
select lower(hex(hk_customer)) as hk_customer, last_updated, attribute, old_value, new_value,
    nullif(upper(replace(trim(old_value), 'ß', 'SS')), '')
        is not distinct from nullif(upper(replace(trim(new_value), 'ß', 'SS')), '') as is_cosmetic
from change
