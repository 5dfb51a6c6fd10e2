"""Reference SQL (DuckDB dialect) for the rating analyses.

Each constant states, independently of the Spark plans, what one analysis
returns over views named after the tables (``rating_lines``, ``movies``,
``users``, ``occupations``).  The test suite runs both and compares.
Rounding uses ``printf('%.2f')``, which rounds the exact binary value
half-to-even like the Spark side.
"""

# Parsed rating lines: strip space/tab/CR/LF, split on commas, type fields.
PARSED_RATINGS = r"""
with stripped as (
  select line_id, shard, line,
         regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as t
  from rating_lines
), pieces as (
  select *, string_split(t, ',') as p from stripped
), parsed as (
  select line_id, shard, line,
    case when t = '' then 0 else len(p) end as n_fields,
    case when regexp_full_match(p[1], '-?[0-9]+') then try_cast(p[1] as bigint) end as user_id,
    case when regexp_full_match(p[2], '-?[0-9]+') then try_cast(p[2] as bigint) end as movie_id,
    case when regexp_full_match(p[3], '-?[0-9]+') then cast(try_cast(p[3] as bigint) as double)
         when regexp_full_match(p[3], '[0-9]+\.[0-9]+') then try_cast(p[3] as double) end as rating,
    case when regexp_full_match(p[4], '-?[0-9]+') then try_cast(p[4] as bigint) end as rated_at,
    t
  from pieces
), outcomes as (
  select *,
    case when t = '' then 'blank'
         when n_fields < 4 then 'too_few_fields'
         when user_id is null then 'bad_user'
         when movie_id is null then 'bad_movie'
         when rating is null then 'bad_rating'
         when rated_at is null then 'bad_epoch'
         else 'ok' end as outcome
  from parsed
), genre_entries as (
  select movie_id, unnest(range(1, len(string_split(genres, '|')) + 1)) as position,
         unnest(string_split(genres, '|')) as genre
  from movies where genres is not null
)
"""

MOVIE_RATING_SUMMARY = PARSED_RATINGS + """
select r.movie_id,
       coalesce(m.title, 'Movie ' || cast(r.movie_id as varchar)) as title,
       cast(printf('%.2f', avg(r.rating)) as double) as avg_rating,
       count(*) as total_ratings
from parsed r left join movies m on r.movie_id = m.movie_id
where r.movie_id is not null and r.rating is not null
group by r.movie_id, m.title
"""

TOP_RATED_MOVIE = "with summary as (" + MOVIE_RATING_SUMMARY + """)
select * from summary where total_ratings >= 5
order by avg_rating desc, total_ratings desc, movie_id asc limit 1
"""

GENRE_RATINGS = PARSED_RATINGS + """
, movie_means as (
  select movie_id, avg(rating) as mean from parsed
  where movie_id is not null and rating is not null group by movie_id
)
select g.genre, cast(printf('%.2f', avg(mm.mean)) as double) as avg_rating
from movie_means mm join genre_entries g on mm.movie_id = g.movie_id
group by g.genre
"""

GENRE_STAGE_COUNTS = PARSED_RATINGS + """
, rated as (select distinct movie_id from parsed where movie_id is not null and rating is not null)
, catalog as (select movie_id from movies where genres is not null)
, matched as (select r.movie_id from rated r join catalog c on r.movie_id = c.movie_id)
, entries as (select g.* from genre_entries g join matched m on g.movie_id = m.movie_id)
select 'lines' as stage, count(*) as row_count from parsed
union all select 'ratings', count(*) from parsed where movie_id is not null and rating is not null
union all select 'rated_movies', count(*) from rated
union all select 'catalog_movies', count(*) from catalog
union all select 'matched_movies', count(*) from matched
union all select 'movie_genre_entries', count(*) from entries
union all select 'genres', count(distinct genre) from entries
"""

RATINGS_BY_GENDER = PARSED_RATINGS + """
select r.movie_id, m.title,
  cast(printf('%.2f', avg(case when u.gender is not distinct from 'M' then r.rating end)) as double) as male_avg,
  cast(printf('%.2f', avg(case when u.gender is distinct from 'M' then r.rating end)) as double) as female_avg
from parsed r join users u on r.user_id = u.user_id join movies m on r.movie_id = m.movie_id
where r.user_id is not null and r.movie_id is not null and r.rating is not null
group by r.movie_id, m.title
"""

RATINGS_BY_GENDER_REPORT = "with g as (" + RATINGS_BY_GENDER + """)
, printed as (
  select movie_id, coalesce(title, 'Movie ' || cast(movie_id as varchar)) as ptitle,
         coalesce(printf('%.2f', male_avg), 'NA') as m, coalesce(printf('%.2f', female_avg), 'NA') as f
  from g
)
select movie_id, cast(row_number() over (order by ptitle, movie_id) as integer) as line_no,
       ptitle || ': M ' || m || ' | F ' || f as line
from printed
"""

RATINGS_BY_AGE_BAND = PARSED_RATINGS + """
, banded as (
  select r.movie_id, r.rating,
    case when u.age < 18 then '0_18' when u.age < 35 then '18_35'
         when u.age < 50 then '35_50' when u.age >= 50 then '50_plus' end as band
  from parsed r join users u on r.user_id = u.user_id
  where r.user_id is not null and r.movie_id is not null and r.rating is not null
)
select b.movie_id, m.title,
  cast(printf('%.2f', avg(case when band = '0_18' then rating end)) as double) as avg_0_18,
  cast(printf('%.2f', avg(case when band = '18_35' then rating end)) as double) as avg_18_35,
  cast(printf('%.2f', avg(case when band = '35_50' then rating end)) as double) as avg_35_50,
  cast(printf('%.2f', avg(case when band = '50_plus' then rating end)) as double) as avg_50_plus
from banded b join movies m on b.movie_id = m.movie_id
group by b.movie_id, m.title
"""

RATINGS_BY_OCCUPATION = PARSED_RATINGS + """
select o.occupation_id, o.occupation,
       cast(printf('%.2f', avg(r.rating)) as double) as avg_rating, count(*) as total_ratings
from parsed r join users u on r.user_id = u.user_id
     join occupations o on u.occupation_id = o.occupation_id
where r.user_id is not null and r.movie_id is not null and r.rating is not null
group by o.occupation_id, o.occupation
"""

OCCUPATION_AGE_BAND_RATINGS = PARSED_RATINGS + """
select o.occupation_id, o.occupation,
  case when u.age < 18 then '0_18' when u.age < 35 then '18_35'
       when u.age < 50 then '35_50' else '50_plus' end as band,
  cast(printf('%.2f', avg(r.rating)) as double) as avg_rating, count(*) as total_ratings
from parsed r join users u on r.user_id = u.user_id
     join occupations o on u.occupation_id = o.occupation_id
where r.user_id is not null and r.movie_id is not null and r.rating is not null
  and u.age is not null
group by all
"""

RATINGS_BY_YEAR = PARSED_RATINGS + """
, dated as (
  select rating, cast(floor(rated_at / 86400.0) as bigint) as day from parsed
  where rating is not null and rated_at is not null
)
select cast(year(date '1970-01-01' + cast(day as integer)) as integer) as year,
       count(*) as total_ratings, cast(printf('%.2f', avg(rating)) as double) as avg_rating
from dated where day between -719162 and 2932896
group by 1 order by 1
"""

GENRE_RATINGS_BY_YEAR = PARSED_RATINGS + """
, dated as (
  select movie_id, rating, cast(floor(rated_at / 86400.0) as bigint) as day from parsed
  where movie_id is not null and rating is not null and rated_at is not null
), means as (
  select movie_id, year(date '1970-01-01' + cast(day as integer)) as year, avg(rating) as mean
  from dated where day between -719162 and 2932896 group by 1, 2
)
select cast(mm.year as integer) as year, g.genre,
       cast(printf('%.2f', avg(mm.mean)) as double) as avg_rating
from means mm join genre_entries g on mm.movie_id = g.movie_id
group by 1, 2
"""

GENDER_VALUE_RATINGS = PARSED_RATINGS + """
select r.movie_id, u.gender, cast(printf('%.2f', avg(r.rating)) as double) as avg_rating,
       count(*) as total_ratings
from parsed r join users u on r.user_id = u.user_id
where r.user_id is not null and r.movie_id is not null and r.rating is not null
group by r.movie_id, u.gender
"""

MOVIE_GENRE_PAIRS = PARSED_RATINGS + """
select movie_id, cast(position as integer) as position, genre from genre_entries
"""

RATING_REFERENCE_AUDIT = PARSED_RATINGS + """
, valid as (
  select * from parsed where user_id is not null and movie_id is not null and rating is not null
)
select 'unknown_movie' as "check", count(*) as ratings, count(distinct movie_id) as distinct_ids
from valid where movie_id not in (select movie_id from movies)
union all
select 'unknown_user', count(*), count(distinct user_id)
from valid where user_id not in (select user_id from users)
"""

USER_PROFILE_AUDIT = """
select 'gender_not_mf' as "check",
       count(*) filter (where gender is null or gender not in ('M', 'F')) as users from users
union all select 'age_invalid', count(*) filter (where age is null or age < 1 or age > 120) from users
union all select 'occupation_unknown', count(*) filter (
  where occupation_id is null or occupation_id not in (select occupation_id from occupations)) from users
union all select 'zip_not_five_digits', count(*) filter (
  where zip_code is null or not regexp_full_match(zip_code, '[0-9]{5}')) from users
"""

DUPLICATE_RATING_LINES = r"""
with s as (
  select regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as line, line_id, shard
  from rating_lines
)
select line, count(*) as copies, min(line_id) as first_line_id, count(distinct shard) as shards
from s where line <> '' group by line having count(*) >= 2
"""

RATING_LINE_AUDIT = PARSED_RATINGS + """
select shard, outcome, count(*) as lines from outcomes group by shard, outcome
"""

RATINGS_INGEST = PARSED_RATINGS + """
select line_id, shard, user_id, movie_id, rating, rated_at from outcomes where outcome = 'ok'
"""

USER_RATING_ACTIVITY = PARSED_RATINGS + """
, dated as (
  select user_id, movie_id, rating, cast(floor(rated_at / 86400.0) as bigint) as d from parsed
  where user_id is not null and movie_id is not null and rating is not null and rated_at is not null
)
select user_id, count(*) as ratings, count(distinct movie_id) as movies,
       cast(printf('%.2f', avg(rating)) as double) as avg_rating,
       min(case when d between -719162 and 2932896 then date '1970-01-01' + cast(d as integer) end)
         as first_day,
       max(case when d between -719162 and 2932896 then date '1970-01-01' + cast(d as integer) end)
         as last_day
from dated group by user_id
"""

RATING_VALUE_DISTRIBUTION = PARSED_RATINGS + """
, counted as (
  select rating, count(*) as ratings from parsed
  where movie_id is not null and rating is not null group by rating
)
select rating, ratings,
       cast(printf('%.2f', (ratings::double / sum(ratings) over ()) * 100) as double) as pct
from counted order by rating
"""

SHARD_TIME_SPAN = PARSED_RATINGS + """
, dated as (
  select shard, outcome,
         case when outcome = 'ok' then cast(floor(rated_at / 86400.0) as bigint) end as d
  from outcomes
)
select shard, count(*) as lines, count(*) filter (where outcome = 'ok') as accepted,
       min(case when d between -719162 and 2932896 then date '1970-01-01' + cast(d as integer) end)
         as first_day,
       max(case when d between -719162 and 2932896 then date '1970-01-01' + cast(d as integer) end)
         as last_day
from dated group by shard
"""

ORACLES = {
    "shard_time_span": SHARD_TIME_SPAN,
    "rating_value_distribution": RATING_VALUE_DISTRIBUTION,
    "user_rating_activity": USER_RATING_ACTIVITY,
    "movie_rating_summary": MOVIE_RATING_SUMMARY,
    "top_rated_movie": TOP_RATED_MOVIE,
    "genre_ratings": GENRE_RATINGS,
    "genre_stage_counts": GENRE_STAGE_COUNTS,
    "ratings_by_gender": RATINGS_BY_GENDER,
    "ratings_by_gender_report": RATINGS_BY_GENDER_REPORT,
    "ratings_by_age_band": RATINGS_BY_AGE_BAND,
    "ratings_by_occupation": RATINGS_BY_OCCUPATION,
    "occupation_age_band_ratings": OCCUPATION_AGE_BAND_RATINGS,
    "ratings_by_year": RATINGS_BY_YEAR,
    "genre_ratings_by_year": GENRE_RATINGS_BY_YEAR,
    "gender_value_ratings": GENDER_VALUE_RATINGS,
    "movie_genre_pairs": MOVIE_GENRE_PAIRS,
    "rating_reference_audit": RATING_REFERENCE_AUDIT,
    "user_profile_audit": USER_PROFILE_AUDIT,
    "duplicate_rating_lines": DUPLICATE_RATING_LINES,
    "rating_line_audit": RATING_LINE_AUDIT,
    "ratings_ingest": RATINGS_INGEST,
}
