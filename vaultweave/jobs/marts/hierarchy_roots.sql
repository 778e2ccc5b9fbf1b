with recursive node as (
    select distinct c_custkey, c_parentkey, c_acctbal from customer_extract
    where extract_date = (select max(extract_date) from customer_extract)
),
placed as (
    select c_custkey, c_custkey as root_custkey, 0::bigint as depth
    from node
    where c_parentkey is null or c_parentkey not in (select c_custkey from node)
    union all
    select node.c_custkey, root_custkey, depth + 1 from node join placed on node.c_parentkey = placed.c_custkey
)
select c_custkey, root_custkey, depth, depth is null as is_cyclic from node left join placed using (c_custkey)
