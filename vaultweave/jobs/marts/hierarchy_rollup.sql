with recursive node as (
    select distinct c_custkey, c_parentkey, c_acctbal from customer_extract
    where extract_date = (select max(extract_date) from customer_extract)
),
membership as (
    select c_custkey as head, c_custkey as member, c_acctbal from node
    union
    select head, node.c_custkey, node.c_acctbal from membership join node on node.c_parentkey = member
)
select head as c_custkey, count(*) as member_count, sum(c_acctbal)::decimal(28, 2) as group_balance
from membership
group by head
