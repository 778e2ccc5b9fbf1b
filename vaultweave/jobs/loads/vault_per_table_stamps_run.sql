-- Step n of the recursion holds the whole satellite after the n-th load.
with recursive staged as (
    select distinct md5(c_custkey::text) as hk_customer,
        md5(concat_ws('||',
            coalesce(c_acctbal::text, '^^'),
            coalesce(nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''), '^^'),
            coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), '^^')
        )) as hashdiff,
        modified_at, extract_date + time '06:00' as loaded_at, 'crm/' || extract_date as source_file,
        dense_rank() over (order by extract_date) as step
    from customer_extract
),
satellite as (
    select * from staged where step = 1
    union all (
        with newest as (
            select * from satellite qualify row_number() over (partition by hk_customer order by modified_at desc) = 1
        )
        select * replace (step + 1 as step) from satellite where step < (select max(step) from staged)
        union all
        select staged.*
        from staged left join newest using (hk_customer)
        where staged.step = (select max(step) + 1 from satellite)
            and staged.modified_at > (select max(modified_at) from satellite)
            and staged.hashdiff is distinct from newest.hashdiff
    )
),
presence as (
    select hk_customer, loaded_at, step is null as is_deleted
    from (select distinct hk_customer from staged)
    cross join (select distinct loaded_at from staged)
    left join staged using (hk_customer, loaded_at)
)
select 'hub' as target, hk_customer, min(loaded_at) as load_time, 'crm' as record_source, null as hashdiff,
    null::boolean as is_deleted
from staged
group by hk_customer
union all
select 'sat', hk_customer, modified_at, source_file, hashdiff, null
from satellite
where step = (select max(step) from staged)
union all
select 'esat', hk_customer, loaded_at, 'crm', null, is_deleted
from presence
qualify is_deleted <> lag(is_deleted, 1, true) over (partition by hk_customer order by loaded_at)
