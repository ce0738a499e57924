"""The property graph of games, players and teams, and network analyses of the source data."""
