"""The jobs, one module per subject.

* `shots`: shot search and shot-level reports (context, orphans, repeats,
  outcome grids, conversion, leaderboard, league and home/away summaries,
  approximate quartiles and distinct counts).
* `spatial`: pitch coordinates, moments, confidence ellipses and outlines,
  shot grids and the shot map.
* `finishing`: situations, chance quality, form, assists, timing, geometry,
  consistency and finishing per season.
* `quality`: validation counts and quarantine of the shot table.
* `directory`: the cross-source player directory and name matching.
* `features`: career statistics and the valuation feature table.
* `valuation`: the market-value model, its metrics and scoring.
* `report`: the valuation page's tables and texts, squad and age reports.
* `profiles`: profile fields from stored web pages.

Each module has plain functions from DataFrames to DataFrames and
`run_<job>(spark, tables_dir)` wrappers that read the source tables.
"""
