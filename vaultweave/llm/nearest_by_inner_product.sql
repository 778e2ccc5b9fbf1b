with vectors as (
    select vec_id, [floor(256 * cast(x as double)) for x in embedding] as v
    from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)
),
scores as (
    select q.vec_id as query_id, c.vec_id, cast(list_inner_product(q.v, c.v) as bigint) as score
    from vectors q join vectors c on q.vec_id != c.vec_id
    where q.vec_id % 50 = 0
)
select
    query_id,
    cast(row_number() over (partition by query_id order by score desc, vec_id) as integer) as rank,
    vec_id,
    score
from scores
qualify rank <= 5
