with rules(rule_host, rule_path, verdict) as (
    values
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
),
addresses as (
    select
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, coalesce(verdict, 'allow') as verdict
from addresses
left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule_host || rule_path) desc) = 1
