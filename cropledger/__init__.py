"""Commodity supply and use accounting on Spark.

From country statistics on production, trade, stocks, prices and uses, the
package cleans and harmonises the tables, reconciles the two reports of each
trade flow, builds closed balances per country, product and year, converts
processed goods to primary equivalents, rolls countries up to model regions,
checks the results and writes model input tables.
"""
