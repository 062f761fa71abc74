{{extended_conditions}}
