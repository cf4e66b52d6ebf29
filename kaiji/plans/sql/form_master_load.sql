-- The form dimension as stored (its key is unique).
SELECT ordinanceCode, ordinanceName, ordinanceCodeShort, formCode, formNumber, formName,
       docTypeCode, docType, disclosureFlag, remarks
FROM form_master
