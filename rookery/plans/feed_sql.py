"""What player profiles and live-game reports hold, as DuckDB SQL.

``PROFILE_VIEWS`` reads ``events`` (a row per finished game and side) and
``moves`` (a row per own move with its phase); the variable ``as_of`` is the end
of the seven days that count.  ``LIVE_VIEWS`` reads ``on_time`` (live moves in
order) and ``position_evals``.  The statements are plain and slow.
"""

PROFILE_VIEWS = """
create view recent as
with inside as (
    select * from events where ts between getvariable('as_of') - interval 7 day and getvariable('as_of')),
     scoped as (select scope, player, game_id, color, ts, result from inside
                union all select 'summed', player, game_id, color, ts, result from inside)
select * from scoped qualify row_number() over (partition by scope, player, game_id order by color) = 1;

create view states as
with marked as (
    select *, row_number() over history as seq, (result is distinct from lag(result) over history)::int as fresh
    from recent window history as (partition by scope, player order by ts, game_id)),
     numbered as (select *, sum(fresh) over (partition by scope, player order by seq) as run from marked)
select *, row_number() over (partition by scope, player, run order by seq) as streak_number from numbered;

create view current as
select scope, player, result, streak_number from states
qualify row_number() over (partition by scope, player order by seq desc) = 1;

create view steps as
select scope, player, seq, result as next_result, lag(result) over history as from_result,
       lag(streak_number) over history as from_number
from states window history as (partition by scope, player order by seq) qualify seq > 1;

create view checks as
select scope, player, game_id, result, figure, phase
from recent join moves using (game_id, color, player) where is_check or move_type = 'CHECK';

create view checked_games as
select scope, player, game_id, result, count(figure) as n
from recent left join (select scope, player, game_id, figure from checks) using (scope, player, game_id)
group by all;
"""

RECENT_GAMES = "select scope, player, game_id, ts, result from recent"

RECENT_FORM = """
select scope, player, count(*), count(*) filter (result = 'WON'), 100 * avg((result = 'WON')::int)
from recent group by scope, player"""

CURRENT_STREAK = "select * from current"

STREAK_TRANSITIONS = """
select scope, player, result, streak_number, coalesce(100 * avg((next_result = 'WON')::int), 0),
       coalesce(100 * avg((next_result = 'LOST')::int), 0), coalesce(100 * avg((next_result = 'DRAW')::int), 0)
from current c left join steps s using (scope, player)
where s.seq is null or (from_result = result and from_number = streak_number)
group by all
union all
select scope, player, result, streak_number, 0, 0, 0 from current c
where exists (select 1 from steps s where s.scope = c.scope and s.player is not distinct from c.player)
  and not exists (select 1 from steps s where s.scope = c.scope and s.player is not distinct from c.player
                  and from_result = result and from_number = streak_number)"""

PREDICTIVE_STREAKS = """
with targets as (select unnest(['WON', 'LOST', 'DRAW']) as target),
     rates as (select scope, player, target, from_result, from_number, min(seq) as seen,
                      100 * avg((next_result = target)::int) as percentage
               from steps cross join targets group by all)
select scope, player, target, from_result, coalesce(from_number, 0), coalesce(percentage, 0)
from current cross join targets left join rates using (scope, player, target)
qualify row_number() over (partition by scope, player, target order by percentage desc, seen) = 1"""

CHECK_STATS = """
with by_count as (select scope, player, n, 100 * avg((result = 'WON')::int) as won, 100 * avg((result = 'LOST')::int) as lost
                  from checked_games group by all),
     winning as (select * from by_count qualify row_number() over (partition by scope, player order by won desc, n) = 1),
     losing as (select * from by_count qualify row_number() over (partition by scope, player order by lost desc, n) = 1),
     totals as (select scope, player, sum(n) as checks, avg(n) as per_game from checked_games group by all)
select scope, player, checks, per_game, winning.n, winning.won, losing.n, losing.lost
from totals join winning using (scope, player) join losing using (scope, player)"""

BEST_CHECKING_PHASE = """
with per_phase as (select scope, player, phase, count(*) as t, count(*) filter (result = 'WON') as w,
                          sum(count(*)) over (partition by scope, player) as all_checks
                   from checks group by scope, player, phase)
select scope, player, phase, coalesce(t, 0), coalesce(100 * t / all_checks, 0), coalesce(w, 0), coalesce(100 * w / t, 0)
from current left join per_phase using (scope, player)
qualify row_number() over (partition by scope, player order by 7 * w + 3 * t desc,
                           list_position(['EARLY', 'MIDDLE', 'LATE'], phase)) = 1"""

BEST_CHECKING_PIECE = """
with per_piece as (select scope, player, figure, count(*) as t, count(*) filter (result = 'WON') as w,
                          sum(count(*)) over (partition by scope, player) as all_checks
                   from checks group by scope, player, figure)
select scope, player, figure, coalesce(t, 0), coalesce(w + 0.3 * t, 0), coalesce(100 * t / all_checks, 0),
       coalesce(w, 0), coalesce(100 * w / t, 0)
from current left join per_piece using (scope, player)
qualify row_number() over (partition by scope, player order by 10 * w + 3 * t desc, figure) = 1"""

TRAILING_MAX_RATING = """
select player, game_id, ts, rating,
       max(rating) over (partition by player order by ts, game_id rows between 2 preceding and current row)
from events"""

TOP_TWO_RATINGS_PER_TYPE = """
select game_type, row_number() over (partition by game_type order by max(rating) desc, player) as place, player, max(rating)
from events where rating is not null and player is not null group by game_type, player qualify place <= 2"""

LIVE_VIEWS = """
create view worth as
select fen, case when mate > 0 then 100 when mate < 0 then -100 else cp / 100.0 end as value from position_evals
qualify row_number() over (partition by fen order by depth desc nulls last, knodes desc nulls last, cp) = 1;

create view valued as
select m.*, case when split_part(m.fen, ' ', 2) = 'b' then 'White' else 'Black' end as color,
       a.value as after, b.value as before,
       upper(substr(regexp_replace(replace(replace(replace(replace(replace(replace(replace(
           split_part(split_part(m.fen, ' ', 1), '/', 9 - substr(lm, 4, 1)::int),
           '8', '        '), '7', '       '), '6', '      '), '5', '     '), '4', '    '), '3', '   '), '2', '  '),
           '1', ' ', 'g'), ascii(lm[3]) - 96, 1)) as letter
from on_time m left join worth a on a.fen = m.fen left join worth b on b.fen = m.prev_fen;
"""

LIVE_SQUARE_CONTROL = """
select game_id, color, substr(lm, 3, 2) as square, count(*) as visits,
       100 * visits / sum(count(*)) over (partition by game_id, color)
from valued group by game_id, color, square"""

LIVE_BEST_SEQUENCE = """
with gains as (select *, case color when 'White' then after - before else before - after end as gain from valued),
     three as (select game_id, color, seq as last_seq, lag(seq, 2) over own as first_seq,
                      gain + lag(gain) over own + lag(gain, 2) over own as total
               from gains window own as (partition by game_id, color order by seq))
select game_id, color, total, first_seq, last_seq from three where total is not null
qualify row_number() over (partition by game_id, color order by round(total, 2) desc, first_seq) = 1"""

LIVE_PIECE_QUALITY = """
with swings as (
    select game_id, color, letter,
           round(case when before is null then 0 when after is null then null
                      when sign(after) <> sign(before) then abs(after) + abs(before)
                      when color = 'White' then after - before else before - after end, 2) as swing
    from valued)
select game_id, color,
       case letter when 'K' then 'King' when 'Q' then 'Queen' when 'R' then 'Rook' when 'B' then 'Bishop'
                   when 'N' then 'Knight' when 'P' then 'Pawn' end as piece,
       count(*), count(*) filter (swing >= 10), count(*) filter (swing >= 3 and swing < 10),
       count(*) filter (swing >= 0.1 and swing < 3), count(*) filter (swing >= -0.1 and swing < 0.1),
       count(*) filter (swing >= -2 and swing < -0.1), count(*) filter (swing is null or swing < -2),
       avg(swing), stddev_pop(swing)
from swings group by game_id, color, piece"""
