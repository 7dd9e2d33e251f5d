with recursive arrived as (select (ingested_at at time zone 'UTC')::date as ingest_day, run_id from posts_raw),
calendar as (
    select unnest(generate_series(min(ingest_day), greatest(max(ingest_day), date '2025-01-19'), interval 1 day))::date as ingest_day
    from arrived
),
days as (
    select ingest_day, count(distinct run_id) as envelopes from calendar left join arrived using (ingest_day) group by 1
),
judged as (
    select ingest_day, envelopes, null::double as usual_envelopes, true as passed, [envelopes] as sound
    from days where ingest_day = (select min(ingest_day) from days)
    union all
    select days.ingest_day, days.envelopes, list_median(sound), days.envelopes * 2 >= list_median(sound),
           if(days.envelopes * 2 >= list_median(sound), list_prepend(days.envelopes, sound)[:7], sound)
    from judged join days on days.ingest_day = judged.ingest_day + 1
)
select * exclude (sound) from judged
