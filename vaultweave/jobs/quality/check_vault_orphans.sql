with occurrence as (
    select 'customer_h' as found_in, 'customer' as entity, hk_customer as hash_key from customer_h
    union all select 'customer_s', 'customer', hk_customer from customer_s
    union all select 'customer_es', 'customer', hk_customer from customer_es
    union all select 'contact_ms', 'customer', hk_customer from contact_ms
    union all select 'subscription_l', 'customer', hk_customer from subscription_l
    union all select 'subscription_l', 'subscription', hk_subscription from subscription_l
    union all select 'subscription_es', 'subscription', hk_subscription from subscription_es
),
rule (entity, found_in, missing_from) as (
    values ('customer', 'customer_s', 'customer_h'), ('customer', 'customer_es', 'customer_h'),
        ('customer', 'contact_ms', 'customer_h'), ('customer', 'subscription_l', 'customer_h'),
        ('customer', 'customer_h', 'customer_es'), ('customer', 'customer_h', 'customer_s'),
        ('subscription', 'subscription_es', 'subscription_l'), ('subscription', 'subscription_l', 'subscription_es')
)
select found_in, missing_from, lower(hex(hash_key)) as hash_key, count(*) as row_count
from rule join occurrence using (entity, found_in)
where not exists (
    select 1 from occurrence as partner
    where partner.entity = rule.entity and partner.found_in = missing_from and partner.hash_key = occurrence.hash_key
)
group by all
