"""``DataFrame -> DataFrame`` operators. Series identity is always a list of key columns."""
