with versions as (
    select distinct *, [
        c_acctbal::text,
        nullif(upper(replace(trim(c_name), 'ß', 'SS')), ''),
        nullif(upper(replace(trim(c_segment), 'ß', 'SS')), '')
    ] as state
    from customer_s
),
marked as (
    select *, state is distinct from lag(state) over (partition by hk_customer order by last_updated) as is_kept
    from versions
),
runs as (
    select *, count_if(is_kept) over (partition by hk_customer order by last_updated) as run from marked
)
select lower(hex(hk_customer)) as hk_customer, lower(hex(hd_customer_s)) as hd_customer_s, last_updated, dv_source,
    c_name, c_segment, c_acctbal, count(*) over (partition by runs.hk_customer, run) as merged_count
from runs
qualify is_kept
