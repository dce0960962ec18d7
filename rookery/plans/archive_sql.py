"""What the silver tables and archive reports hold, as DuckDB SQL.

The statements read two tables, ``games`` (the bronze layer without its plies)
and ``plies``, through the views below.  They state each result in the plainest
way, without regard for speed.  The variable ``least`` is the number of games
that an opening needs.
"""

VIEWS = """
create view sides as
select game_id, 'White' as color, white as player, black as opponent, start_ts, game_type, opening,
       white_elo as rating, white_diff as rating_change, termination,
       case result when 'White Won' then 'Win' when 'Black Won' then 'Loss' else 'Draw' end as outcome
from games
union all
select game_id, 'Black', black, white, start_ts, game_type, opening, black_elo, black_diff, termination,
       case result when 'Black Won' then 'Win' when 'White Won' then 'Loss' else 'Draw' end
from games;

create view swings as
with earlier as (
    select *, lag(eval) over (partition by game_id order by ply) as prev_eval from plies)
select *,
       case when prev_eval is null then 0
            when eval is null then null
            when sign(eval) <> sign(prev_eval) then abs(eval) + abs(prev_eval)
            when color = 'White' then eval - prev_eval
            else prev_eval - eval end as swing,
       case when sign(eval) <> sign(prev_eval) then 1 else 0 end as lead_change
from earlier;

create view qualities as
select *, case when swing >= 10 then 'Best' when swing >= 3 then 'Great' when swing >= 0.1 then 'Good'
               when swing >= -0.1 then 'Inaccuracy' when swing >= -2 then 'Mistake' else 'Blunder' end as quality
from swings;

create view eval_stats as
select game_id, sum(lead_change) as lead_changes, max(eval) as max_white_advantage,
       min(eval) as max_black_advantage, avg(swing) as avg_eval_swing, max(swing) as max_eval_swing
from swings group by game_id;

create view styles as
select game_id, avg_eval_swing, max_eval_swing, lead_changes,
       case when abs(avg_eval_swing) < 0.4 then 'Glatke' when abs(max_eval_swing) < 1.5 then 'Uravnotežene'
            when abs(max_eval_swing) < 3 then 'Oštre' when lead_changes <= 3 then 'Tesne'
            when lead_changes > 3 then 'Divlje' else 'Iznenađujuće' end as style
from games left join eval_stats using (game_id);

create view bands as
select game_id, (white_elo + black_elo) / 2.0 as avg_rating,
       case when white_elo + black_elo >= 5400 then 'Super_GM' when white_elo + black_elo >= 5200 then 'Elite_GM'
            when white_elo + black_elo >= 5000 then 'GM_Level' when white_elo + black_elo >= 4800 then 'IM_Level'
            when white_elo + black_elo >= 4600 then 'FideMaster'
            when white_elo + black_elo >= 4400 then 'CandidateMaster' else 'Low_Elo' end as elo_category
from games;

create view daily as
select start_ts::date as game_date, year(start_ts) as year, month(start_ts) as month, day(start_ts) as day,
       opening, eco, game_type, elo_category, coalesce(is_rated, false)::int as rated,
       coalesce(result = 'White Won', false)::int as white_win,
       coalesce(result = 'Black Won', false)::int as black_win, coalesce(result = 'Draw', false)::int as draw
from games join bands using (game_id);

create view recent as
select * from daily where game_date > (select max(game_date) from daily) - 5;

create view day_periods as
select game_id, start_ts, case when hour(start_ts) between 5 and 11 then 'Morning'
                               when hour(start_ts) between 12 and 17 then 'Day' else 'Evening' end as day_period
from games;

create view scores as
select game_id, color, piece, player, outcome, count(*) as moves,
       count(*) filter (quality = 'Best') as best, count(*) filter (quality = 'Great') as great,
       count(*) filter (quality = 'Good') as good, count(*) filter (quality = 'Inaccuracy') as inaccuracy,
       count(*) filter (quality = 'Mistake') as mistake, count(*) filter (quality = 'Blunder') as blunder,
       count(*) filter (is_capture) as captures, count(*) filter (is_check) as checks,
       5 * best + 3 * great + 2 * good - inaccuracy - 3 * mistake - 5 * blunder
           + 0.5 * captures + 0.5 * checks as score
from qualities join sides using (game_id, color)
group by game_id, color, piece, player, outcome;
"""

_RESULTS = """count(*) as games, count(*) filter (outcome = 'Win') as wins,
       count(*) filter (outcome = 'Loss') as losses, count(*) filter (outcome = 'Draw') as draws"""

PLY_EVAL_SWINGS = "select game_id, ply, color, eval, prev_eval, swing, lead_change from swings"

MOVE_QUALITY = "select game_id, ply, color, piece, swing, quality from qualities"

GAME_EVAL_STATS = "select * from eval_stats"

GAME_STYLES = "select * from styles"

RATING_BANDS = "select * from bands"

SILVER_DAILY = "select * from daily"

PLAYER_GAMES = """
select game_id, color, player, opponent, start_ts, game_type, opening, rating, rating_change, outcome from sides"""

GAME_DAY_PERIODS = "select * from day_periods"

PIECE_SCORES = "select * from scores"

OPENING_NAME_WORDS = r"""
select word, count(*) from (select unnest(regexp_split_to_array(opening, '\s+')) as word from games)
where word <> '' group by word"""

OPENINGS_ABOVE_AVERAGE = """
select * from (
    select game_type, opening, count(*) as used_num, avg(white_win) as win_rate,
           (select avg(white_win) from recent r where r.game_type is not distinct from d.game_type) as global_win_rate
    from recent d group by game_type, opening)
where used_num >= getvariable('least') and win_rate > global_win_rate"""

OPENING_POPULARITY_TREND = """
with used as (select game_date, opening, count(*) as n from recent group by all),
     tops as (select distinct opening from (
         select opening, row_number() over (partition by game_date order by n desc, opening nulls first) as k from used)
         where k = 1),
     days as (select distinct game_date from recent)
select t.opening, d.game_date, count(r.game_date), coalesce(sum(white_win), 0), coalesce(sum(black_win), 0),
       coalesce(sum(draw), 0)
from tops t cross join days d
left join recent r on r.opening is not distinct from t.opening and r.game_date = d.game_date
group by t.opening, d.game_date"""

BAND_TYPE_ROLLUP = """
select elo_category, game_type, false, count(*), sum(white_win), avg(white_win) from daily group by all
union all
select elo_category, 'ALL', true, count(*), sum(white_win), avg(white_win) from daily group by all"""

OPENING_OUTCOME_RATES = """
select opening, game_type, count(*), sum(white_win), sum(black_win), sum(draw), avg(white_win), avg(black_win), avg(draw)
from daily group by opening, game_type"""

STRONG_DAY_PERIODS = f"""
select * from (
    select player, day_period, {_RESULTS}, wins / games as win_rate,
           (select avg((outcome = 'Win')::int) from sides x where x.player is not distinct from s.player) as overall
    from sides s join day_periods using (game_id) group by player, day_period)
where win_rate > overall"""

PLAYER_TOP_OPENINGS = f"""
with scoped as (select player, game_type as scope, opening, outcome from sides
                union all select player, 'ALL', opening, outcome from sides),
     counted as (select player, scope, opening, {_RESULTS} from scoped group by player, scope, opening)
select player, scope, row_number() over (partition by player, scope order by games desc, opening nulls first) as place,
       opening, games, wins, losses, draws, wins / games, losses / games, draws / games
from counted qualify place <= 5"""

PLAYER_COLOR_STATS = f"""
select player, color, {_RESULTS}, avg(rating_change) from sides group by player, color"""

TILT_AFTER_RESULT = f"""
with ordered as (
    select *, lag(outcome) over (partition by player order by start_ts nulls first, game_id, color) as before from sides)
select *, win_rate - overall from (
    select player, before, {_RESULTS}, wins / games as win_rate,
           (select avg((outcome = 'Win')::int) from sides x where x.player is not distinct from o.player) as overall
    from ordered o where before is not null group by player, before)"""

BEST_WORST_PIECE = """
with totals as (
    select player, piece, sum(score) as score, sum(moves) as moves, sum(best) as best, sum(great) as great,
           sum(good) as good, sum(inaccuracy) as inaccuracy, sum(mistake) as mistake, sum(blunder) as blunder,
           sum(captures) as captures, sum(checks) as checks
    from scores group by player, piece)
select player, 'best', * exclude (player) from totals
qualify row_number() over (partition by player order by score desc, piece) = 1
union all
select player, 'worst', * exclude (player) from totals
qualify row_number() over (partition by player order by score, piece) = 1"""

PLAYER_STYLE_TREND = f"""
select player, style, start_ts::date as game_date, {_RESULTS}, (20000 * wins + games) // (2 * games) / 100,
       (20000 * losses + games) // (2 * games) / 100, (20000 * draws + games) // (2 * games) / 100
from sides join styles using (game_id) group by player, style, start_ts::date"""

STYLE_OUTCOMES = """
select style, count(*), sum(white_win), sum(black_win), sum(draw), avg(white_win), avg(black_win), avg(draw)
from (select style, coalesce(result = 'White Won', false)::int as white_win,
             coalesce(result = 'Black Won', false)::int as black_win, coalesce(result = 'Draw', false)::int as draw
      from games join styles using (game_id))
group by style"""

TERMINATION_SHARES = """
with ends as (select game_id, arg_max(is_mate, ply) as mated from plies group by game_id),
     counted as (select player, outcome, case when mated then 'Checkmate' else termination end as reason, count(*) as games
                 from sides left join ends using (game_id) group by all)
select *, games / sum(games) over (partition by player, outcome) from counted"""

COMEBACK_WINS = """
with placed as (
    select game_id, color, case when color = 'White' then eval else -eval end as own_eval,
           100 * (ply // 2 + 1) as place, max(ply // 2 + 1) over (partition by game_id, color) as last from plies),
     behind as (select distinct game_id, color from placed
                where place >= 33 * last and place < 66 * last and own_eval < -0.5)
select player, count(*) as games, count(*) filter (outcome = 'Win') as wins, wins / games
from sides join behind using (game_id, color) group by player"""
