SELECT position, label FROM label_names
