with event as (
    select last_updated::date as day, is_deleted, lag(is_deleted) over history as was_deleted,
        lead(last_updated::date) over history as next_day
    from (select distinct * from customer_es where hk_customer <> unhex(repeat('0', 32)))
    window history as (partition by hk_customer order by last_updated)
),
calendar as (
    select unnest(generate_series(date '2024-01-01', date '2025-02-28', interval 1 day))::date as report_date
)
select report_date,
    count(*) filter (not is_deleted and (next_day is null or next_day > report_date)) as live_count,
    count(*) filter (day = report_date and not is_deleted and was_deleted is null) as new_count,
    count(*) filter (day = report_date and is_deleted and not was_deleted) as deleted_count,
    count(*) filter (day = report_date and not is_deleted and was_deleted) as revived_count
from calendar left join event on day <= report_date
group by report_date
