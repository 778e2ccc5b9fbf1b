with cut as (
    select hk_customer, last_updated as valid_from,
        lead(last_updated) over (partition by hk_customer order by last_updated) as next_cut
    from (select hk_customer, last_updated from customer_s union select hk_customer, last_updated from customer_es)
)
select lower(hex(cut.hk_customer)) as hk_customer, c_custkey, valid_from,
    coalesce(next_cut, timestamp '9999-12-31') as valid_to, next_cut is null as is_current,
    c_name, c_segment, c_acctbal
from cut
asof join customer_s as s on s.hk_customer = cut.hk_customer and valid_from >= s.last_updated
asof join customer_es as es on es.hk_customer = cut.hk_customer and valid_from >= es.last_updated
join customer_h as h on h.hk_customer = cut.hk_customer
where not is_deleted and cut.hk_customer <> unhex(repeat('0', 32))
