SELECT standing_id, race_id, driver_id, forename, surname, wins FROM named_standings
