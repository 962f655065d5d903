SELECT exporter_code, importer_code, item_code, year, measure, value FROM flows
