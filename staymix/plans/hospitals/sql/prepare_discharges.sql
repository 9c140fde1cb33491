SELECT * FROM prepared_stay
