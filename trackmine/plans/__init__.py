"""Jobs: operators chained over the tables of one data folder."""
