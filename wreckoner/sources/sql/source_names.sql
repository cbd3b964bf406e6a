SELECT unnest(['Units', 'Primary_Person', 'Charges', 'Damages', 'Endorse', 'Restrict'])
    AS source_name
