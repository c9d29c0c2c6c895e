"""Player network analysis: duos, groups, influence, ratings and discovery of new players."""
