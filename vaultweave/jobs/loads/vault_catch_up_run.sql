-- Step n of the recursion holds both satellites after the n-th daily run.
with recursive extracts as (
    select 'customer_s' as target, md5(c_custkey::text) as hash_key, c_custkey, c_acctbal as amount,
        modified_at as last_updated, extract_date
    from customer_extract
    union
    select 'subscription_s', md5(concat(subscription_id, '-', c_custkey, '-', company_code, '-', article_no)),
        c_custkey, monthly_fee, modified_at, extract_date
    from subscription_extract
),
staged as (select *, dense_rank() over (partition by target order by extract_date) as step from extracts),
satellite as (
    select * from staged where step = 1
    union all (
        with newest as (
            select * from satellite
            qualify row_number() over (partition by target, hash_key order by last_updated desc) = 1
        ),
        marks as (select target, max(last_updated) as mark from satellite group by target)
        select * replace (step + 1 as step) from satellite where step < (select max(step) from staged)
        union all
        select staged.*
        from staged join marks using (target) left join newest using (target, hash_key)
        where staged.step = (select max(step) + 1 from satellite) and staged.last_updated > mark
            and (newest.step is null or staged.amount is distinct from newest.amount)
    )
),
daily as (
    select * from satellite qualify row_number() over (partition by target, hash_key order by last_updated desc) = 1
),
reloaded as (select * from staged qualify step = max(step) over (partition by target)),
compared as (
    select reloaded.*, daily.amount as old_amount, daily.last_updated as old_time,
        coalesce(reloaded.c_custkey::text, repeat('0', 32)) as nk_customer,
        daily.step is null
            or (reloaded.last_updated > daily.last_updated and reloaded.amount is distinct from daily.amount)
            as is_caught_up
    from reloaded left join daily using (target, hash_key)
    where reloaded.c_custkey is null
        or reloaded.c_custkey in (select c_custkey from reloaded where target = 'customer_s')
)
select target, hash_key, nk_customer, ('0x' || right(md5(nk_customer), 16))::ubigint::decimal(20, 0) as sk_customer,
    if(is_caught_up, amount, old_amount) as amount, if(is_caught_up, last_updated, old_time) as last_updated,
    is_caught_up
from compared
